"""Invented web pages from which the main-text model learns.

An element marked ``main`` begins main text and one marked ``rest`` ends it; both hold for everything
inside, until a mark further down says otherwise. Text outside any mark is not main text.
"""

LABELLED_PAGES = (
    """<html><head><title>Weather</title></head><body><header><a href="/">Daily</a> <span>Your morning paper</span></header>
    <nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sports</a></li><li><a href="/c">Money</a></li></ul></nav>
    <article main><h1>Storm reaches the coast</h1><p>The storm reached the coast early on Monday, and schools stayed shut.</p>
    <p>Trains run <a href="/t">late</a>, the operator said. Roads are open again.</p><ul><li>Wear boots.</li><li>Stay inside.</li></ul>
    <div rest class="ad">Buy two umbrellas, get one free. Only today!</div><p>More rain will follow.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten tips for your garden</a></li><li><a href="/2">Who won?</a></li></ul></aside>
    <footer>Copyright Daily. All rights reserved. <a href="/imprint">Imprint</a></footer></body></html>""",
    """<html><body><div id="header"><div class="logo">Cooks</div><div class="menu"><a href="/x">Recipes</a><a href="/y">Shop</a></div></div>
    <div class="cookie-notice">We use cookies to improve this site. By staying here you agree to them. <button>OK</button></div>
    <div id="content" main><h1>Bread without effort</h1><p>Mix flour, water and salt. Wait for one night.</p><p>Bake it hot.</p>
    <blockquote>My aunt has baked it this way for forty years.</blockquote><p>Let it cool.</p></div>
    <div class="comments"><h2>Comments</h2><div class="comment"><p>I tried it and it was very good, thank you for this.</p></div>
    <div class="comment"><p>Mine was flat. What did I do wrong with the yeast?</p></div></div>
    <form><label>Your mail</label><input><button>Subscribe</button></form>
    <div id="footer"><p>Cooks is a trademark of nobody. Write to us whenever you like.</p></div></body></html>""",
    """<html><body><nav><a href="/">Home</a><a href="/docs">Docs</a></nav><main main><h1>Install</h1><p>Unpack the archive and run it.</p>
    <pre>unpack archive; run</pre><h2>Settings</h2><table><tr><th>Name</th><th>Meaning</th></tr><tr><td>size</td><td>bytes kept</td></tr></table>
    <p>Restart it afterwards.</p><section rest class="comments"><p>It works on my machine, but only after a restart of it.</p></section></main>
    <footer><p>Made by volunteers.</p></footer></body></html>""",
    """<html><body><div class="banner advert"><p>The best shoes of the year are waiting for you in our shop.</p></div>
    <article main><header><h1>A walk in the hills</h1><p>A day outside, from dawn to dusk.</p></header><section><h2>Morning</h2>
    <p>We left the village before dawn, with bread, cheese and one map.</p></section><section><p>At noon the fog was gone.</p></section>
    <footer rest class="share"><a href="/f">Share</a><a href="/m">Mail</a></footer></article>
    <section class="comments"><h2>3 comments</h2><p>Lovely story, we went there last year and met the same dog.</p><p>Where is it?</p></section>
    <aside><p>Subscribe to our newsletter and never miss a walk again.</p></aside><footer>&copy; Hills and more</footer></body></html>""",
    """<html><body><ul class="navigation"><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul><div class="wrapper">
    <div class="post" main><h2>On tea</h2><div class="text"><p>Tea needs water just below the boil. It needs time, too.</p>
    <p>Black tea takes four minutes.</p><p>Green tea takes two.</p></div></div>
    <div class="related"><h3>Related</h3><p><a href="/c">On coffee, and why we drink it</a></p></div>
    <div class="notice"><p>This site will be closed for repairs on Sunday. We are sorry.</p></div></div>
    <div class="footer">All texts may be shared. <a href="/l">Licence</a></div></body></html>""",
    """<html><body><nav><ul><li><a href="/k">Start</a></li></ul></nav><div class="ad">Half price on all sofas, this week only.</div>
    <article main><h1>Short note</h1><p>Yes.</p><p><b>The vote is over.</b></p><p>Nobody won.</p></article>
    <div class="ad">Learn to sing in ten days. First lesson free.</div><aside class="notice">Please read our new terms of use.</aside>
    <footer>Note, 12 Long Street. Call us.</footer></body></html>""",
    """<html><body><header class="top"><h1>The Review</h1><nav><a href="/r">Reviews</a></nav></header><main><article main><h2>A quiet film</h2>
    <p>Nothing happens for an hour, and it is wonderful.</p><figure><figcaption>The lake in the film</figcaption></figure>
    <p>See it with a friend.</p></article><div id="comments"><ol><li><p>I fell asleep, and so did my friend, in the first half.</p></li>
    <li><p>Best film of the year for me.</p></li></ol></div></main><div class="sidebar"><p>Win tickets! Write to us by Friday.</p></div></body></html>""",
    """<html><body main><p>A page from the early days has no frame at all, only text.</p><p>It ends here.</p>
    <h2>Links</h2><p>There are none.</p></body></html>""",
    """<html><body><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li><li><a href="/c">Three</a></li></ul></nav>
    <div class="ad">New phones for less. See the shop.</div><article main><h1>One paragraph is enough</h1>
    <p>This page has a single paragraph, which is long enough to fill a line or two of a narrow column on a small screen.</p></article>
    <footer>&copy; The short page. Ask us anything.</footer></body></html>""",
    """<html><body><nav><a href="/a">Up</a></nav><div class="ad">Sale.</div><article main><h1>Closed</h1><p>Closed today.</p></article>
    <footer>The shop, 4 Hill Road, open from nine to five on all other days of the week.</footer></body></html>""",
    """<html><body><header>The Gazette, since 1901</header><article main><p>The bridge is open.</p></article><aside><p>Weather: rain.</p></aside>
    <section class="comments"><p>At last! I have waited for this bridge since I was a child.</p></section></body></html>""",
    """<html><body><div class="menu"><a href="/a">Start</a></div><main main><h1>Lost cat</h1><p>Grey, shy, answers to Tom. Last seen by the mill.</p></main>
    <div class="newsletter"><p>Get all lost cats by mail, once a week.</p></div><footer><p>Printed by the village.</p></footer></body></html>""",
)
